"""Sources and sinks: transaction lines, word lists, XML dump records, text writers."""

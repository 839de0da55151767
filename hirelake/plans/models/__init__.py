"""Reports built on Spark MLlib: pay estimates, occupations, segments and topics."""

"""DataFrame -> DataFrame operators: bars, records, adjustment, audit and refresh."""

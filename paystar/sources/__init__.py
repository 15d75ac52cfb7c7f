"""Sources and sinks: yearly export tables, raw export files and lines, the
staging table, CSV exports and the stored star schema."""

"""Sources and sinks: input tables, named files, keyed tables and the shared working directory."""

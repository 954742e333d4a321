"""Sources and sinks: survey tables, archives, landing tables, exported objects."""

"""Sources and sinks: the table store, clustered fact writes, order uploads,
the users REST endpoint and its landing area."""

"""Jobs that load data into the replica."""

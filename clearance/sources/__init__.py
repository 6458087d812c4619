"""Input layers: declared schemas, readers and the network-manager reference list."""

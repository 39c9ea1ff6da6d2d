"""Sources and sinks: staged feed tables, incoming CSV files and exported mart files."""

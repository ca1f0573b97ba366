"""Jobs that chain operators and write their results to a target directory."""

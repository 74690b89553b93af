"""Individual steps of the warehouse jobs, each runnable standalone to inspect its effect on a dataset."""

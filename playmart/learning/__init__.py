"""Models trained on the staged history. Those with a cutoff train only on data strictly before it."""

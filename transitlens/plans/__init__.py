"""Plans: the model's tables wired together, and the jobs that build and store them."""

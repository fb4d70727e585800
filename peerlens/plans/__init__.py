"""Table dependencies and the jobs that build and refresh the warehouse."""

"""DataFrame-level operators of the merge, tagging and audio jobs."""

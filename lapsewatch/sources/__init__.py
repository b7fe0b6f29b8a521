"""Input readers and atomic writers that prevent interrupted jobs from leaving partially written tables."""

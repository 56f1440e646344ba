"""DataFrame operators: expansions, counts, history, rankings and sketches."""

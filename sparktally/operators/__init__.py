"""DataFrame-to-DataFrame operators: words, markers, sets, matrices, sketches, map/reduce."""

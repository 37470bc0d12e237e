"""Jobs and reports wired from sources, operators and sinks."""

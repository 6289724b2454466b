"""Column expressions: tokenising, line parsing, JSON checks, decoders and encoders."""

"""DataFrame operators: route graph build, graph analytics, validation, sketches."""

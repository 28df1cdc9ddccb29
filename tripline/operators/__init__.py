"""DataFrame operators: layers, marts, checks, profiles and reports."""

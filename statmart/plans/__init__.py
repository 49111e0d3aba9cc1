"""The basketball models and jobs, composed from statmart operators."""

"""Feature pipelines and report jobs composed from the operators."""

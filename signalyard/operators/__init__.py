"""DataFrame transformations for analysing spans, logs and metric points."""

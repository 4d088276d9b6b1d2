"""DataFrame-to-DataFrame operators: cleaning, splitting, features, metrics, drift."""

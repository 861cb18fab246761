"""DataFrame -> DataFrame steps: cleaning, sampling and reports."""

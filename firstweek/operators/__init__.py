"""DataFrame-to-DataFrame steps of the feature jobs and the data checks around them."""

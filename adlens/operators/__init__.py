"""DataFrame-to-DataFrame operators of the ad-log jobs."""

"""DataFrame-to-DataFrame operators of the batch reports and the ad feed."""

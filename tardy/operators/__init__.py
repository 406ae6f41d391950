"""DataFrame-to-DataFrame operators of the delivery-risk jobs."""

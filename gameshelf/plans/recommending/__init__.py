"""Jobs that prepare the catalog for a recommender: rankings, nearest neighbours and predictions."""

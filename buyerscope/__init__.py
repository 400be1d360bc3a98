"""Customer segmentation for online marketplaces, as Spark jobs."""

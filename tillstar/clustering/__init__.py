"""Exact density-based clustering (HDBSCAN) of customers, as a pipeline of Spark jobs.

    cells         partition the feature space into cells that each fit in one task
    neighbours    compute exact nearest neighbours and core distances
    reachability  build a sparse graph with the same connectivity as the complete mutual reachability graph
    spanning      compute the graph's minimum spanning tree
    selection     build the condensed tree and select the most stable clusters
    segments      derive business-facing customer segments from the clusters
    outliers      identify and explain outlier customers

`summaries` runs the pipeline on a compressed grid, `lineage` runs it for all months at once, and `kmeans` is a simpler
alternative. `geometry` and `borders` provide the array helpers that each task applies to its own cell.
"""

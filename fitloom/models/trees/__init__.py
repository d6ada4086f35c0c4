"""Random forests and fully grown classification trees.

MLlib's trees cannot produce the results the studies report. MLlib does not expose bootstrap samples,
so there is no out-of-bag estimate; its forests depend on the input partitioning; and it holds each
tree in a single process, although a fully grown tree is as large as its training data.

- ``nodes``: node records, bootstrap sampling and row routing.
- ``splitting``: histograms and split selection within a task.
- ``thresholds``: Spark jobs that rank all values for binning and exact splits.
- ``growing``: Spark jobs that grow a forest level by level from partitions of the training rows.
- ``forest`` and ``classifier``: the models, with forest persistence in ``forest_tables``.
"""

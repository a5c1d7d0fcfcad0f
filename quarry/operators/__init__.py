"""DataFrame operators: DataFrames in, DataFrames out.

* ``relational`` - common values, top rows
* ``explore``    - column profiles, histograms, shares of a total
* ``running``    - cumulative sums over an ordered column, computed in
  ranges so no single task sees every row
* ``matching``   - the latest earlier event that is large enough, in one sorted pass
* ``sampling``   - reproducible splits and exact-size samples
* ``dedup``      - one record per key by a stated preference
"""

"""Machine learning on MLlib.

* ``features`` - category indexing, one-hot, assembly, scaling, weights
* ``metrics``  - exact ROC / PR areas and curves, rule and regression errors
* ``models``   - estimators with MLlib's default settings
* ``tuning``   - grid search with reproducible folds
* ``tracking`` - a run table of params, metrics and saved model versions
"""

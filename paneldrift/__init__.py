"""Distribution-drift analytics for daily time-series panels, as Spark DataFrame operators.

The package turns a raw load log of daily bars into cleaned, feature-rich panels, tags rows with
labelled date periods, compares each period with a baseline (Kolmogorov-Smirnov, Population
Stability Index, autoencoder reconstruction error, a boosted-tree classifier), ranks the detectors
against the known labels, and scores incoming requests in batch or as a stream.

Sub-packages:

* ``sources``   - typed readers, load-log reduction, wide/long reshaping and sinks;
* ``functions`` - column-expression builders (window frames, bin rule, p-values);
* ``operators`` - DataFrame -> DataFrame operators (features, drift tests, models, scoring);
* ``plans``     - jobs that bind the operators to a folder of tables;
* ``streaming`` - Structured Streaming variants of the load-log upsert and request scoring.
"""

from paneldrift.schema import FEATURES

__all__ = ["FEATURES"]

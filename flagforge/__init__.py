"""flagforge: Spark jobs that build, profile and model labelled data-quality anomaly extracts.

The library is a set of functions from DataFrame to DataFrame:

* ``sources``   read the contract layers, the DQ warning log, raw extract CSV lines and
                nested JSON configuration documents, and write delimited outputs;
* ``functions`` column expressions shared by the operators (masks, payload keys, labels,
                statistics, running totals over ordered groups, p-values);
* ``operators`` warnings, layers, quotas, sampling, profiling, class statistics, features,
                models, evaluation metrics, threshold tuning and drift tests;
* ``plans``     end-to-end jobs over a folder of tables, one function per job;
* ``streaming`` Structured Streaming versions of the warning summaries and labels.
"""

__version__ = "0.1.0"

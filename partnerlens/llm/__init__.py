"""Text-corpus operators for preparing language-model training data, each a Spark job over whole tables.

License and secret scans, a quality classifier, toxicity scoring, benchmark decontamination, line and document
deduplication, document fingerprints, WARC archives and SentencePiece encoding. ``jobs`` binds the operators to
the tables of a folder. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

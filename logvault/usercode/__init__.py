"""Example user programs for the map and reduce steps (word count), shipped as files."""

import os

HERE = os.path.dirname(os.path.abspath(__file__))
WORDCOUNT_MAPPER = os.path.join(HERE, "wordcount_mapper.py")
WORDCOUNT_REDUCER = os.path.join(HERE, "wordcount_reducer.py")

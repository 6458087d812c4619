"""Jobs of the brush-clearing obligation model, each a function of a SparkSession and a data root.

Every job returns a lazy DataFrame over whole layers (all communes and departments at once); the callers decide
whether to write it, count it or join it further.
"""

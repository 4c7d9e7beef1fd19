import os

# Spark uses every core during the tests, so NumPy threads would only add CPU contention.
os.environ.setdefault("OMP_NUM_THREADS", "1")

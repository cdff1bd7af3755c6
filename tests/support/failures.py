"""Fault injection for simulating executor loss."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_executors(spark):
    """Drop the executor's shuffle outputs and cached RDD blocks whenever a new active stage is detected."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        seen_stages = set()
        while not stop_event.wait(0.005):
            if new_stages := set(sc.statusTracker().getActiveStageIds()) - seen_stages:
                seen_stages |= new_stages
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()

"""Where intermediate tables go, and settings that hold for one job."""

from types import SimpleNamespace

from roofline.session import checkpoint_dir, small_batches


class Context:
    """A stand-in for a Spark context that only remembers its checkpoint folder."""

    master, folder = "local[2]", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(**settings):
    # core settings such as this folder can't be changed while a session runs, so there is no set()
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=Context())


def test_named_folder_is_used():
    named = session(**{"spark.checkpoint.dir": "/shared"})
    assert checkpoint_dir(named) == named.sparkContext.folder == "/shared"


def test_one_folder_is_made_where_none_is_named():
    unnamed = session()
    assert checkpoint_dir(unnamed) == checkpoint_dir(unnamed) == unnamed.sparkContext.folder
    cluster = session(**{"spark.sql.warehouse.dir": "/warehouse"})
    cluster.sparkContext.master = "spark://host"
    assert checkpoint_dir(cluster).startswith("/warehouse/")


def test_small_batches_end_with_the_job(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with small_batches(spark, 20):
        assert spark.conf.get(key) == "20"
    assert spark.conf.get(key) == before

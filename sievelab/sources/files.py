"""Path utilities backed by the Hadoop FileSystem API."""

from pyspark.sql import DataFrame, SparkSession

_FILES_PER_TASK = 5_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def scanned_files(scan: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan, including empty files. The file list stays in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_rdd = spark._jsc.sc().parallelize(
        uris, uris.length() // _FILES_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, encoder).toDF(), spark
    ).toDF("uri")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)

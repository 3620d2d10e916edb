"""A persistable spark.ml Transformer that turns image bytes into features, and SQL
registration of the image kernels."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.operators import images as im
from aviary.session import ship_package

METHODS = ("histogram", "pixels")


class ImageFeaturizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Features from an image-bytes column: ``histogram`` (64 colour shares) or ``pixels``
    (width*height*3 values after a Lanczos resize). Rows that fail get null features
    and a text in ``errorCol``."""

    method = Param(Params._dummy(), "method", "histogram or pixels", typeConverter=TypeConverters.toString)
    width = Param(Params._dummy(), "width", "pixel target width", typeConverter=TypeConverters.toInt)
    height = Param(Params._dummy(), "height", "pixel target height", typeConverter=TypeConverters.toInt)
    errorCol = Param(Params._dummy(), "errorCol", "error column", typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "content", outputCol: str = "features", method: str = "histogram",
                 width: int = 96, height: int = 80, errorCol: str = "error"):
        super().__init__()
        self._setDefault(inputCol="content", outputCol="features", method="histogram", width=96, height=80,
                         errorCol="error")
        self._set(inputCol=inputCol, outputCol=outputCol, method=method, width=width, height=height, errorCol=errorCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        method = self.getOrDefault(self.method)
        if method not in METHODS:
            raise ValueError(f"unknown feature method: {method!r}")
        ship_package(df.sparkSession)
        src = F.col(self.getInputCol())
        if method == "histogram":
            out = df.withColumn("_f", im._histogram(src))
            feats = F.col("_f.hist")
        else:
            size = (F.lit(self.getOrDefault(self.width)), F.lit(self.getOrDefault(self.height)))
            out = df.withColumn("_f", im._pixels(src, *size))
            feats = F.transform(F.col("_f.features"), lambda v: v.cast("double"))
        return out.withColumn(self.getOutputCol(), feats) \
            .withColumn(self.getOrDefault(self.errorCol), F.col("_f.error")).drop("_f")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the kernels to SQL: colour_histogram(content), image_info(content),
    resize_nearest(content, w, h), to_grey(content)."""
    ship_package(spark)
    spark.udf.register("colour_histogram", im._histogram)
    spark.udf.register("image_info", im._decode_info)
    spark.udf.register("resize_nearest", im._resize_nearest)
    spark.udf.register("to_grey", im._grey)

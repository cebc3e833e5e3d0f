"""Java UDFs for tight loops that are too fine-grained to vectorize with NumPy.

The source is compiled at runtime by Janino, which is bundled with Spark, so there is nothing to
build or install. Spark then distributes the JAR to the executors.
"""

import atexit
import tempfile
import threading
import weakref
import zipfile
from importlib import resources
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession


class JavaFunctions:
    """Loader for the UDFs nested in Java class `name`, whose source is in the Python `package`."""

    def __init__(self, package: str, name: str):
        self.package, self.name = package, name
        self._jar = None
        self._sessions = weakref.WeakSet()
        self._lock = threading.Lock()

    def call(
        self, spark: SparkSession, udf_name: str, return_type: str, *columns: Column
    ) -> Column:
        """Apply the named UDF to `columns`, for use in this session's DataFrames."""
        with self._lock:
            if spark not in self._sessions:
                self._jar = self._jar or self._compile(spark)
                spark.sql(f'ADD JAR "{self._jar.as_uri()}"')
                self._sessions.add(spark)
        loader = spark._jsparkSession.sharedState().jarClassLoader()
        instance = loader.loadClass(f"demandkit.{self.name}${udf_name}").newInstance()
        # As with `arrow_batch_udf`, the flag only stops Spark from evaluating the UDF twice.
        udf = (
            _to_java_udf(spark, instance, return_type)
            .withName(udf_name)
            .asNondeterministic()
        )
        return Column(
            udf.apply(spark._jvm.PythonUtils.toSeq([column._jc for column in columns]))
        )

    def _compile(self, spark: SparkSession) -> Path:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(
            resources.files(self.package).joinpath(f"{self.name}.java").read_text()
        )
        temp_dir = tempfile.TemporaryDirectory(prefix="demandkit-")
        atexit.register(temp_dir.cleanup)
        jar_path = Path(temp_dir.name, f"{self.name}.jar")
        with zipfile.ZipFile(jar_path, "w") as jar:
            for class_name, bytecode in compiler.getBytecodes().items():
                jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
        return jar_path


def _to_java_udf(
    spark: SparkSession, instance: JavaObject, return_type: str
) -> JavaObject:
    """Call `functions.udf` via reflection, since Py4J would resolve to the Scala overload."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    sql = jvm.org.apache.spark.sql
    arg_types = new_array(jvm.Class, 2)
    args = new_array(jvm.Object, 2)
    arg_types[0], args[0] = instance.getClass().getInterfaces()[0], instance
    arg_types[1], args[1] = (
        sql.types.DataType._java_lang_class,
        sql.types.DataType.fromDDL(return_type),
    )
    return sql.functions._java_lang_class.getMethod("udf", arg_types).invoke(None, args)

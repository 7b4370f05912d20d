"""Compile the package's Java sources on first use with Spark's bundled Janino compiler."""

from __future__ import annotations

import io
import zipfile
from importlib import resources

from pyspark.sql import SparkSession


def compile_and_register_class(spark: SparkSession, package: str, name: str):
    """Compile `name.java` from `package`, ship it to the executors as a JAR and return its driver class loader."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.setParentClassLoader(spark._jsc.hadoopConfiguration().getClassLoader())
    compiler.cook(resources.files(package).joinpath(f"{name}.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            jar.writestr(
                zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"),
                bytes(bytecode),
            )
    spark._jsparkSession.addArtifact(jar_buffer.getvalue(), f"tickertone-{name}.jar")
    return compiler.getClassLoader()

"""A file format for named NumPy arrays that tasks write to shared storage and memory-map.

A file starts with eight magic bytes, the header length as a little-endian 64-bit integer, and the header:
a JSON list of [name, dtype, shape]. The arrays follow in that order, each padded to an eight-byte boundary.
"""

import json
import math
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_MAGIC = b"TLARRAY1"
_ALIGNMENT = 8
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_folder_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark folder path to a fully qualified URI that tasks can open with PyArrow."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    qualified_path = hadoop_path.getFileSystem(
        sc._jsc.hadoopConfiguration()
    ).makeQualified(hadoop_path)
    scheme, _, rest = qualified_path.toUri().toASCIIString().partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def write_arrays(folder_uri: str, prefix: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write the arrays to a new file under ``folder_uri`` and return the filename.

    Each call generates a unique filename, so task retries are safe: only the file returned by the
    successful attempt is ever read.
    """
    filename = f"{prefix}-{uuid.uuid4().hex}.bin"
    filesystem, path = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(path)
    header = json.dumps(
        [[key, array.dtype.str, array.shape] for key, array in arrays.items()]
    ).encode()
    header += b" " * (-len(header) % _ALIGNMENT)
    with filesystem.open_output_stream(f"{path}/{filename}") as stream:
        stream.write(_MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            stream.write(array.tobytes())
            stream.write(bytes(-array.nbytes % _ALIGNMENT))
    return filename


def load_arrays(folder_uri: str, filename: str) -> dict[str, np.ndarray]:
    """Load a file's arrays as read-only. Mounted files are memory-mapped; remote files are read into memory."""
    filesystem, path = fs.FileSystem.from_uri(f"{folder_uri}/{filename}")
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        content = source.read_buffer()
    if content[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{folder_uri}/{filename} is not a file of arrays.")
    offset = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
    arrays = {}
    for key, dtype, shape in json.loads(content[16:offset].to_pybytes()):
        arrays[key] = np.frombuffer(content, dtype, math.prod(shape), offset).reshape(
            shape
        )
        offset += arrays[key].nbytes + -arrays[key].nbytes % _ALIGNMENT
    return arrays

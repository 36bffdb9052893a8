"""The image store: one file per admitted prescription upload."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

COPY_BYTES = 1 << 20


def _digest(store: fs.FileSystem, path: str) -> tuple[int, str]:
    size, sha256 = 0, hashlib.sha256()
    with store.open_input_stream(path) as source:
        while data := source.read(COPY_BYTES):
            size += len(data)
            sha256.update(data)
    return size, sha256.hexdigest()


def copy_file(source: str, target: str, incoming: str) -> tuple[int, str]:
    """Copy one file and return its size and SHA-256.

    The copy is written under a name of its own in the folder ``incoming`` and then renamed, so ``target`` is never half
    a file, whatever happens to the task. A target that already holds the same bytes is left alone.
    """
    files, path = fs.FileSystem.from_uri(source)
    store, target_path = fs.FileSystem.from_uri(target)
    found = _digest(files, path)
    if store.get_file_info(target_path).type == fs.FileType.File and _digest(store, target_path) == found:
        return found
    _, part = fs.FileSystem.from_uri(f"{incoming}/{uuid.uuid4().hex}")
    with files.open_input_stream(path) as stream, store.open_output_stream(part, compression=None) as out:
        while data := stream.read(COPY_BYTES):
            out.write(data)
    store.move(part, target_path)
    return found


def store_images(admitted: DataFrame, store_dir: str) -> DataFrame:
    """Copy the files of admitted uploads into ``store_dir`` under their stored names.

    ``admitted`` has ``upload_id, admitted, image_url`` and ``file``, where the uploaded file lies; it stays there. Paths are
    URIs that all executors share. Gives ``upload_id, image_url, bytes_stored, sha256`` for every admitted upload, and copies when it is run:
    each task copies its own rows' files, without sending them anywhere else. Running it again adds and changes nothing.
    """
    incoming = f"{store_dir.rstrip('/')}.incoming"

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (store_dir, incoming):
            store, path = fs.FileSystem.from_uri(folder)
            store.create_dir(path, recursive=True)
        for batch in batches:
            urls = batch.column(1).to_pylist()
            found = [copy_file(file, f"{store_dir}/{url.rsplit('/', 1)[1]}", incoming)
                     for url, file in zip(urls, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([size for size, _ in found], pa.int64()),
                 pa.array([sha256 for _, sha256 in found], pa.string())], ["upload_id", "image_url", "bytes_stored", "sha256"])

    return admitted.where("admitted").select("upload_id", "image_url", "file").mapInArrow(
        copy, "upload_id string, image_url string, bytes_stored long, sha256 string")

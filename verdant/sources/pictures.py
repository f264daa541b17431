"""Stored pictures and a decoder for the plain PNG files among them."""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.sources.tables import read_declared

PICTURE_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                               T.StructField("picture", T.BinaryType())])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def read_pictures(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of image files; the bytes are only scanned where they are used."""
    return read_declared(spark, path, PICTURE_SCHEMA, ("path", "picture"), "pictures")


def decode_png(data: bytes, size: int = 224) -> np.ndarray:
    """Pixels (``size`` x ``size`` x 3, 0 to 255) of an 8-bit RGB PNG with unfiltered rows.

    Pictures of another size are scaled to the nearest pixel.  Anything that cannot be
    decoded raises ValueError with the reason.
    """
    if not data:
        raise ValueError("empty file")
    if not data.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG file")
    at, kind, header, packed = len(PNG_SIGNATURE), b"", b"", []
    while kind != b"IEND":
        length, kind = struct.unpack(">I4s", data[at:at + 8].ljust(8, b"\xff"))
        body = data[at + 8:at + 8 + length]
        at += length + 12  # length, kind and checksum
        if at > len(data):
            raise ValueError("file is cut short")
        if kind == b"IHDR":
            header = body
        elif kind == b"IDAT":
            packed.append(body)
    if len(header) != 13:
        raise ValueError("PNG file without a header")
    width, height, *form = struct.unpack(">IIBBBBB", header)
    if form != [8, 2, 0, 0, 0]:
        raise ValueError("PNG file is not plain 8-bit RGB")
    row = 1 + 3 * width
    try:
        # No more than the header promises is unpacked, however much there is.
        pixels = zlib.decompressobj().decompress(b"".join(packed), height * row)
    except zlib.error as error:
        raise ValueError("damaged pixel data") from error
    if not width or not height or len(pixels) < height * row:
        raise ValueError("pixels are missing")
    rows = np.frombuffer(pixels, np.uint8).reshape(height, row)
    if rows[:, 0].any():
        raise ValueError("PNG file has filtered rows")
    image = rows[:, 1:].reshape(height, width, 3)
    return image[np.arange(size) * height // size][:, np.arange(size) * width // size]

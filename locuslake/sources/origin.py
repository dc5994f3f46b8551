"""Opening a manifest's sources from inside a task, as streams."""

import hashlib
import http.client
import io
import ssl
import string
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa

from locuslake.storage import resolve_arrow_path

# How many sources a job reads at once unless told otherwise, to spare the publishers.
MAX_DOWNLOADS = 256

_HTTP_SCHEMES = ("http://", "https://")
_MAX_NAME_LENGTH = 255
# On an object store every unbuffered read is a request of its own.
_READ_AHEAD_BYTES = 4 << 20
_RETRIED_STATUSES = (408, 429, 500, 502, 503, 504)


def mirror_name(src: str) -> str:
    """The file name under which a mirror holds a source: its text, or its hash if too long."""
    name = quote(src, safe="")
    return (
        name
        if len(name) <= _MAX_NAME_LENGTH
        else hashlib.sha256(src.encode()).hexdigest()
    )


def _site(url: str) -> tuple[str, str | None, int]:
    parts = urlsplit(url)
    return (
        parts.scheme,
        parts.hostname,
        parts.port or (443 if parts.scheme == "https" else 80),
    )


class ResumableResponseBody(io.RawIOBase):
    """A response body that is requested again, up to `attempts` times, if its transfer breaks off.

    Publishers needn't support ranges: the bytes that were already handed on are skipped, once
    their checksum has shown that they are still the same.
    """

    def __init__(self, request: Callable[[], BinaryIO], attempts: int):
        self._request = request
        self._attempts_left = attempts - 1
        self._n_read = self._checksum = 0
        self._body = io.BytesIO()
        self._reopen()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            try:
                if self._is_broken:
                    self._reopen()
                data = self._read(len(buffer))
                break
            except (
                ConnectionError,
                TimeoutError,
                ssl.SSLError,
                http.client.IncompleteRead,
            ):
                if not self._attempts_left:
                    raise
                self._is_broken, self._attempts_left = True, self._attempts_left - 1
        buffer[: len(data)] = data
        self._n_read, self._checksum = self._n_read + len(data), zlib.crc32(
            data, self._checksum
        )
        return len(data)

    def close(self) -> None:
        self._body.close()
        super().close()

    def _read(self, size: int) -> bytes:
        data = self._body.read(size)
        if not data and (missing := getattr(self._body, "length", None)):
            raise ConnectionError(f"the connection closed {missing} bytes early")
        return data

    def _reopen(self) -> None:
        self._body.close()
        self._body, left, checksum = self._request(), self._n_read, 0
        while left and (data := self._read(min(left, _READ_AHEAD_BYTES))):
            left = left - len(data)
            checksum = zlib.crc32(data, checksum)
        if left or checksum != self._checksum:
            raise OSError("the source changed while it was being fetched")
        self._is_broken = False


@dataclass(frozen=True)
class Origin:
    """Where sources are read from.

    A source is its own URL or path, and a bare catalog id names a file below `archives`. A
    `mirror` stands in for both, holding each source under its `mirror_name`. Either may be a
    folder or an HTTP base URL. `headers` holds each publisher's own request headers, such as a
    token, under its `scheme://host`. No other host gets them, not even through a redirect.
    """

    mirror: str | None = None
    archives: str | None = None
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if not all(site.startswith(_HTTP_SCHEMES) for site in self.headers):
            raise ValueError(
                "headers must be given per publisher, under its scheme://host"
            )

    def open(self, src: str | None) -> BinaryIO:
        location = self._locate(src)
        if location.startswith(_HTTP_SCHEMES):
            request = partial(self._request, quote(location, safe=string.punctuation))
            return io.BufferedReader(ResumableResponseBody(request, self.attempts))
        file_system, path = resolve_arrow_path(location)
        return io.BufferedReader(file_system.open_input_file(path), _READ_AHEAD_BYTES)

    def seekable_size(self, src: str | None) -> int:
        """The size of a source that can be read from any offset; 0 for any other, or on failure."""
        with suppress(OSError, pa.ArrowException):
            if not (location := self._locate(src)).startswith(_HTTP_SCHEMES):
                file_system, path = resolve_arrow_path(location)
                return file_system.get_file_info(path).size or 0
        return 0

    def _locate(self, src: str | None) -> str:
        if not src:
            raise FileNotFoundError("the entry names no source")
        is_located = "://" in src or src.startswith(("/", "file:"))
        base = self.mirror or (None if is_located else self.archives)
        return f"{base.rstrip('/')}/{mirror_name(src)}" if base else src

    def _request(self, url: str) -> BinaryIO:
        for attempt in range(self.attempts - 1):
            try:
                return self._request_once(url)
            except OSError as error:
                answered = isinstance(error, urllib.error.HTTPError)
                if answered and error.code not in _RETRIED_STATUSES:
                    raise
                time.sleep(self.backoff_seconds * 2**attempt)
        return self._request_once(url)

    def _request_once(self, url: str) -> BinaryIO:
        request = urllib.request.Request(url)
        own = (
            headers
            for site, headers in self.headers.items()
            if _site(site) == _site(url)
        )
        for name, value in next(own, {}).items():
            request.add_unredirected_header(name, value)
        response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        if response.status != 200:
            response.close()
            raise urllib.error.HTTPError(
                url, response.status, "not a whole file", None, None
            )
        return response

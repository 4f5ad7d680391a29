"""Small per-batch state folders for ``foreachBatch`` jobs.

Batch ``N`` writes its outputs under ``.../batch=N`` with overwrite and marks
the state complete last, so a batch replayed after a failure rewrites the
same folders and the next batch reads the newest completed state before it.
"""

from pyarrow import fs as pafs

from hourglass.plans.lake import arrow_filesystem

DONE = "_DONE"


def _fs(uri: str):
    return arrow_filesystem(uri)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def mark_done(root: str, batch_id: int) -> None:
    filesystem, path = _fs(batch_dir(root, batch_id))
    filesystem.create_dir(path, recursive=True)
    with filesystem.open_output_stream(f"{path}/{DONE}") as f:
        f.write(b"")


def latest_done(root: str, before: int | None = None) -> int | None:
    """Newest completed batch id (below ``before`` when given), or None."""
    filesystem, path = _fs(root)
    if filesystem.get_file_info(path).type != pafs.FileType.Directory:
        return None
    best = None
    for info in filesystem.get_file_info(pafs.FileSelector(path)):
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("batch="):
            n = int(name.split("=", 1)[1])
            if (before is None or n < before) and \
                    filesystem.get_file_info(f"{info.path}/{DONE}").type == pafs.FileType.File:
                best = n if best is None or n > best else best
    return best


def is_dir(uri: str) -> bool:
    filesystem, path = _fs(uri)
    return filesystem.get_file_info(path).type == pafs.FileType.Directory


def write_number(uri: str, value: int | None) -> None:
    """Store one integer (or nothing) as a small text file."""
    filesystem, path = _fs(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as f:
        f.write(b"" if value is None else str(value).encode())


def read_number(uri: str) -> int | None:
    filesystem, path = _fs(uri)
    with filesystem.open_input_stream(path) as f:
        text = f.read().decode().strip()
    return int(text) if text else None

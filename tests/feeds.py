"""A small synthetic feed on disk and a fake FTP client that reads from it.

The shorthand '1:a1' denotes a row with ID 1 and SMILES 'a1'. The SMILES identifies the source row,
so tests can check which rows a merge retained.
"""

import ftplib
import gzip
from pathlib import Path

from pyspark import TaskContext

from molharbor.session import register_pickle_by_value

HEADER = "Compound ID\tSMILES\tStandard InChi\tStandard InChiKey"

DATA_FILES = {
    "frontfile/2018/12/31/e.chemicals.tsv.gz": "4:e1 5:e2",
    "frontfile/2019/01/24/a.chemicals.tsv.gz": "1:a1 2:a2 1:a3",
    "frontfile/2019/01/24/b.chemicals.tsv.gz": "2:b1 3:b2",
    "frontfile/2019/01/25/c.chemicals.tsv.gz": "9:c1",
    "frontfile/2019/01/26/d.chemicals.tsv.gz": "1:d1 4:d2",
    "frontfile/2019/01/26/d_supp.chemicals.tsv.gz": "8:s1",
    "frontfile/2019/01/28/f.chemicals.tsv.gz": "",
    "backfile/1950_1969/g.tsv.gz": "1:g1 2:g2 1:g3",
    "backfile/1970/h.tsv.gz": "2:h1 3:h2",
    "backfile/1970/i_supp.tsv.gz": "2:i1 4:i2",
    "backfile/2019/j.tsv.gz": "1:j1",
    "backfile/misc/k.tsv.gz": "7:k1",
}
TEXT_FILES = {
    "frontfile/2019/01/25/newfiles.txt": "/2019/01/25/c.biblio.json.gz\n",
    "frontfile/2019/01/26/newfiles.txt": (
        "/2019/01/26/d.chemicals.tsv.gz\r\n"
        "/2019/01/26/d_supp.chemicals.tsv.gz\r\n"
        "/2018/12/31/e.chemicals.tsv.gz"
    ),
    "backfile/1970/notes.txt": "not data",
}

register_pickle_by_value(__name__)


def write_file(root, path, content):
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)


def gzip_lines(*lines):
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def make_data_file(row_spec):
    pairs = (row.split(":") for row in row_spec.split())
    return gzip_lines(
        HEADER,
        *(f"{chem_id}\t{smiles}\tInChI={smiles}\tKEY" for chem_id, smiles in pairs),
    )


def write_feed(root):
    for path, row_spec in DATA_FILES.items():
        write_file(root, path, make_data_file(row_spec))
    for path, text in TEXT_FILES.items():
        write_file(root, path, text.encode())
    return str(root)


def summarize_store(store):
    """Return the store's rows in ``id:smiles`` shorthand, sorted by ID."""
    rows = sorted(store.read().select("chem_id", "smiles").collect())
    return " ".join(f"{chem_id}:{smiles}" for chem_id, smiles in rows)


class FakeFtp:
    """A fake FTP client backed by a local directory, with dummy credentials."""

    USER, PASSWORD = "reader", "not-a-real-password"

    def __init__(self, home, has_mlsd=True, broken_attempts=0):
        self.home = Path(home)
        self.has_mlsd = has_mlsd
        self.broken_attempts = broken_attempts

    def connect(self, host, port, timeout):
        assert (host, port) == ("feed.example", 21)

    def login(self, user, password):
        if (user, password) != (self.USER, self.PASSWORD):
            raise ftplib.error_perm("530 Login incorrect.")

    def close(self):
        pass

    def nlst(self, folder):
        if not (self.home / folder).is_dir():
            raise ftplib.error_perm("550 No such directory.")
        return [f"{folder}/{entry.name}" for entry in (self.home / folder).iterdir()]

    def mlsd(self, folder):
        if not self.has_mlsd:
            raise ftplib.error_perm("500 Unknown command.")
        yield ".", {"type": "cdir"}
        for path in self.nlst(folder):
            entry_type = "dir" if (self.home / path).is_dir() else "file"
            yield Path(path).name, {"type": entry_type, "modify": "20190126030405.123"}

    def size(self, path):
        if not (self.home / path).is_file():
            raise ftplib.error_perm("550 Not a file.")
        return (self.home / path).stat().st_size

    def voidcmd(self, command):
        return "213 20190126030405" if command.startswith("MDTM") else "200 OK"

    def retrbinary(self, command, callback, block_bytes):
        path = command.removeprefix("RETR ")
        midpoint = self.size(path) // 2
        callback((self.home / path).read_bytes()[:midpoint])
        if TaskContext.get().attemptNumber() < self.broken_attempts:
            raise ftplib.error_temp("426 Connection closed; transfer aborted.")
        callback((self.home / path).read_bytes()[midpoint:])

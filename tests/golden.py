"""A hand-made export with a row on each side of every period boundary (as_of 2024-05-31).

All numbers and identifiers are made up for the tests.
"""

GOLDEN_LINES = [
    '"2024-01-31","2024-01-31 23:59:59","","s01","d01","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-02-01","2024-02-01 00:00:00","","s02","d02","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-02-29","2024-02-29 23:59:59","","s03","d03","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-03-01","2024-03-01 00:00:00","","s04","d04","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-03-31","2024-03-31 23:59:59","","s05","d05","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-04-01","2024-04-01 00:00:00","","s06","d06","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-04-30","2024-04-30 23:59:59","","s07","d07","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-05-01","2024-05-01 00:00:00","","s08","d08","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-05-31","2024-05-31 23:59:59","","s09","d09","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-06-01","2024-06-01 00:00:00","","s10","d10","BEGIN","InitialDPArg","1001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-05-10","2024-05-10 12:00:00","","s11","d11","END","ApplyChargingReportArg","1002",0,0,0,0,0,"2002",0,0,0,0',
    '"2024-02-10","2024-02-10 12:00:00","","s12","d12","BEGIN","InitialDPArg","1003",0,0,0,0,0,"2003",0,0,0,0',
    '"2024-02-10","2024-02-10 12:00:00","","s12","d12","BEGIN","InitialDPArg","1003",0,0,0,0,0,"2003",0,0,0,0',
    '"2024-04-15","2024-04-15 12:00:00","","s14","d14","BEGIN","initialdparg","1004",0,0,0,0,0,"2004",0,0,0,0',
    '"2024-04-15","2024-04-15 12:00:00","","s15","d15","END","","1004",0,0,0,0,0,"",0,0,0,0',
    '"2024-04-15","2024-04-15 12:00:00","","s16","d16","BEGIN","CapInitialDP","01001",0,0,0,0,0,"2001",0,0,0,0',
    '"2024-04-15","2024-04-15 12:00:00","","s17","d17","BEGIN","InitialDPArg","",0,0,0,0,0,"2001",0,0,0,0',
]

# caller -> (30, 30_upd, 60, 90); None is an empty report field.
GOLDEN_REPORT = {
    "01001": (1, 1, 1, 1),
    "1001": (2, 2, 4, 6),
    "1002": (None, None, None, None),
    "1003": (None, None, None, 2),
    "1004": (None, None, None, None),
}


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path

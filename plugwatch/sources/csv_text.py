"""Options under which text survives a CSV file unchanged.

Padding is kept, quotes are doubled, line feeds may stand inside quotes, an
empty text is written as ``""`` and a null as nothing.
"""

from __future__ import annotations

CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Only a field without any text is null, so no text may stand for it.
CSV_READ = CSV_WRITE | {"multiLine": True, "nullValue": "\u0000null\u0000"}

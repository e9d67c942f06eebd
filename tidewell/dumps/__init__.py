"""Load JSON-lines exports of the document collections."""

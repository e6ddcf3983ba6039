"""Named jobs: each reads landed tables under a root folder and composes operators."""

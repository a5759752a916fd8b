"""Text corpus preparation for language-model training: archives, cleaning, search, mixing and packing.

This package is optional. It depends on the rest of the library, which never imports it.
"""

"""Puts the repository root on the import path so the package and tests import under any runner."""

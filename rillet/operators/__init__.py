"""DataFrame -> DataFrame operators over reading lines, readings and historian records."""

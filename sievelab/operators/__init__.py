"""General-purpose DataFrame operators and models, independent of any specific dataset."""

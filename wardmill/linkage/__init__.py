"""Record linkage between the registries and the death index."""

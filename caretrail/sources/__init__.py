"""Data sources and sinks: landed feeds, HL7 messages, stored layers and the catalog."""

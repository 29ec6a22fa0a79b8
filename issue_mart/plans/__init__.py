"""Jobs over the issue tracker's tables: documents, exports, reports and history."""

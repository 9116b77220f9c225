"""Data quality audits that detect, quantify and trace issues in the feeds and the warehouse."""

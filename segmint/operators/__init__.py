"""DataFrame-to-DataFrame building blocks: rules, membership evaluation, campaigns,
control tables, pair overlap and connected components, and sketches."""

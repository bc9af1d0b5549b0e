"""Machine-learned counterparts of the rule-based risk score. All training runs on the cluster, over full tables."""
